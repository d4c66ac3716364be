"""Reference SQL (DuckDB dialect) stating what the data quality report returns."""

DATA_QUALITY_REPORT_SQL = """
with d as (
    select *, count(*) as copies from freight_loads group by all
),
l as (
    select
        sum(copies - 1) as exact_repeat,
        count(*) filter (where recorded_at < max_rec) as superseded,
        sum(copies) filter (where ship_date is null) as ship_date_null,
        sum(copies) filter (where ship_date <= date '2018-10-27' or ship_date > date '2022-11-14') as outside_window,
        sum(copies) filter (where transportation_mode_description is null
            or transportation_mode_description not in ('TRUCKLOAD (DRY VAN)', 'TRUCKLOAD (TEMP-CONTROLLED)')) as other_mode,
        sum(copies) filter (where distance_imp is null or isnan(distance_imp) or distance_imp <= 0) as bad_miles,
        sum(copies) filter (where fuel_charge_amount is null or isnan(fuel_charge_amount) or fuel_charge_amount <= 0) as bad_charge,
        sum(copies) filter (where distance_imp > 0 and not isnan(distance_imp)
            and fuel_charge_amount > 0 and not isnan(fuel_charge_amount)
            and not isfinite(fuel_charge_amount / distance_imp)) as bad_ratio,
        sum(copies) filter (where (origin_zip3 is not null and not regexp_full_match(origin_zip3, '[0-9]{3}'))
            or (dest_zip3 is not null and not regexp_full_match(dest_zip3, '[0-9]{3}'))) as bad_zip3
    from (select *, max(recorded_at) over (partition by load_id) as max_rec from d) x
),
r as (
    select
        count(*) - (select count(*) from (select distinct data_timestamp, mode, od_pair from lane_rates)) as republished,
        count(*) filter (where dayofweek(data_timestamp) <> 0) as not_sunday,
        count(*) filter (where od_pair is not null and not regexp_full_match(od_pair, '(?s)[0-9]{3}.[0-9]{3}')) as bad_od_pair,
        count(*) filter (where miles is null or isnan(miles) or miles <= 0) as bad_miles
    from lane_rates
),
p as (
    select count(*) filter (where coalesce(case when json_valid(payload) then json_type(payload) end, '') <> 'ARRAY') as invalid_json
    from price_payloads
)
select 'freight_loads' as table_name, check_name, coalesce(failing_rows, 0) as failing_rows
from (unpivot (select coalesce(columns(*), 0) from l) on exact_repeat, superseded, ship_date_null, outside_window, other_mode, bad_miles, bad_charge,
      bad_ratio, bad_zip3 into name check_name value failing_rows)
union all
select 'lane_rates', check_name, coalesce(failing_rows, 0)
from (unpivot (select coalesce(columns(*), 0) from r) on republished, not_sunday, bad_od_pair, bad_miles into name check_name value failing_rows)
union all
select 'price_payloads', 'invalid_json', invalid_json from p
"""
