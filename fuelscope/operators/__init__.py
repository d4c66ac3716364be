"""DataFrame operators: exact ranks and quantiles, trims, series, band, box statistics."""

from fuelscope.operators.band import band_averages, projection_band
from fuelscope.operators.boxstats import box_stats
from fuelscope.operators.compare import compare_to_band, trend_points
from fuelscope.operators.fit import implied_surcharge_fit
from fuelscope.operators.checkpointing import materialize, shared_folder
from fuelscope.operators.quantiles import group_median, group_quantiles, percent_ranks
from fuelscope.operators.series import forward_mean, series_gaps
from fuelscope.operators.trimming import TrimCutoffs, trim, trim_cutoffs, trim_cutoffs_frame

__all__ = [
    "TrimCutoffs",
    "band_averages",
    "box_stats",
    "compare_to_band",
    "forward_mean",
    "group_median",
    "group_quantiles",
    "implied_surcharge_fit",
    "materialize",
    "shared_folder",
    "percent_ranks",
    "projection_band",
    "series_gaps",
    "trend_points",
    "trim",
    "trim_cutoffs",
    "trim_cutoffs_frame",
]
