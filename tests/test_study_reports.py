"""Study reports over made-up tables, against the same study worked out row by row in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import defaultdict
from statistics import median

import numpy as np
import pytest

from fuelscope.plans import costs, formulas, loads, prices, rates, reports, studies

LOADS = (
    "load_id long, ship_date date, transportation_mode_description string, origin_zip3 string, dest_zip3 string, "
    "distance_imp double, fuel_charge_amount double, recorded_at timestamp"
)
RATES = "rate_id long, data_timestamp date, mode string, od_pair string, miles double, effective_fuel_charge double, published_at timestamp"
MODES = {"TRUCKLOAD (DRY VAN)": "VAN", "TRUCKLOAD (TEMP-CONTROLLED)": "REEFER"}
ZIPS = ["900", "945", "606", "100", "070", "850", "K1A", None]
MILES = [50.0, 100.0, 240.0, 250.0, 600.0, 749.0, 900.0, 1500.0]
SUNDAY, NOW = dt.date(2020, 1, 5), dt.datetime(2020, 9, 1)
SCENARIOS = [("low_fsc", 1.5, 7.0), ("mid_fsc", 1.25, 6.0), ("high_fsc", 1.0, 5.0)]
SCHEDULES = [("plain", 1.2, 6.0, False), ("whole cents", 1.2, 6.5, True)]
DISTRICTS = {900: "PADD5", 945: "PADD5", 606: "PADD2", 100: "PADD1"}


class Study:
    """The made-up rows and what follows from them."""

    def __init__(self):
        rnd = random.Random(21)
        self.loads = [
            (n, SUNDAY + dt.timedelta(days=rnd.randint(0, 55)), rnd.choice(list(MODES)), rnd.choice(ZIPS), rnd.choice(ZIPS), rnd.choice(MILES), rnd.randint(10, 900) / 1.0, NOW)
            for n in range(400)
        ]
        self.rates = [
            (n, SUNDAY + dt.timedelta(weeks=n % 8), rnd.choice(["VAN", "REEFER", "van"]), f"{rnd.choice(ZIPS[:6])}-{rnd.choice(ZIPS[:6])}", rnd.choice(MILES) + n, rnd.randint(10, 900) / 1.0, NOW)
            for n in range(400)
        ]
        self.series = {
            (ticker, place): [(SUNDAY + dt.timedelta(days=1 + 7 * week), round(rnd.uniform(2, 4), 3)) for week in range(20)]
            for ticker, place in [("DOE", "USA"), ("DOE", "PADD5"), ("DOEG", "USA")]
        }

    def write(self, spark, folder):
        payloads = [
            (n, ticker, place, NOW, json.dumps([{"data_Timestamp": str(ds), "data_Value": y} for ds, y in rows]))
            for n, ((ticker, place), rows) in enumerate(self.series.items())
        ]
        tables = {
            "freight_loads": (self.loads, LOADS),
            "lane_rates": (self.rates, RATES),
            "price_payloads": (payloads, "payload_id long, ticker string, geography string, fetched_at timestamp, payload string"),
            "fsc_scenarios": (SCENARIOS, "scenario string, base_price double, mpg double"),
            "fsc_schedules": (SCHEDULES, "schedule_name string, base_price double, mpg double, round_up_cents boolean"),
            "fuel_districts": (list(DISTRICTS.items()), "zip3 long, geography string"),
        }
        for name, (rows, schema) in tables.items():
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    @staticmethod
    def classes(origin, dest, miles):
        ends = [int(z) if z and z.isdigit() else None for z in (origin, dest)]
        west = [z is not None and z > 888 for z in ends]
        padd = "full PADD5" if all(west) else "half PADD5" if any(west) else None if None in ends else "not PADD5"
        areas = {"0": "atlantic", "1": "atlantic", "6": "midwest", "8": "west", "9": "west"}
        region = None if None in ends else "-".join(sorted((areas[origin[0]], areas[dest[0]]), reverse=True))
        haul = next((name for top, name in [(100, "city"), (250, "short"), (500, "mid"), (750, "tweener"), (1000, "long")] if miles < top), "extra-long")
        places = [DISTRICTS.get(z) for z in ends]
        return {"padd": padd, "region": region, "haul": haul}, places[0] if places[0] and places[0] == places[1] else "USA"

    def trimmed(self):
        """(load, date of its week, cost per mile) of the loads that the trim keeps."""
        cost = {row[0]: row[6] / row[5] for row in self.loads}
        rank = {load: sum(c < own for c in cost.values()) / (len(cost) - 1) for load, own in cost.items()}
        latest = defaultdict(lambda: dt.date.min)
        for row in self.loads:
            week = (row[1] - SUNDAY).days // 7
            latest[week] = max(latest[week], row[1])
        return [(row, latest[(row[1] - SUNDAY).days // 7] + dt.timedelta(days=2), cost[row[0]]) for row in self.loads if 0.05 < rank[row[0]] < 0.95]

    def medians(self, source, by=lambda mode, place: ()):
        """(kind, date, segment, ...) to median, with what ``by`` adds from mode and geography."""
        groups = defaultdict(list)
        if source == "load":
            rows = [(day, MODES[r[2]], r[3], r[4], r[5], cost) for r, day, cost in self.trimmed()]
        else:
            current = {r[1:4]: r for r in self.rates}.values()  # all were published at once, so the largest id counts
            rows = [(r[1] + dt.timedelta(days=1), r[2], *r[3].split("-"), r[4], math.floor(100 * r[5] / r[4] + 0.5) / 100) for r in current]
        for day, mode, origin, dest, miles, cost in rows:
            classes, place = self.classes(origin, dest, miles)
            for kind, segment in {"mode": mode, **classes}.items():
                groups[(kind, day, segment, *by(mode, place))].append(cost)
        return {key: median(found) for key, found in groups.items()}

    def band(self, place="USA"):
        rows = self.series["DOE", place]
        for at in range(len(rows) - 9):
            mean = sum(y for _, y in rows[at : at + 10]) / 10
            for name, base, mpg in SCENARIOS:
                yield (*rows[at], mean, mean / 6, name, (mean - base) / mpg)

    def compared(self, source, kind, medians=None, place="USA"):
        """Band rows with each median of their date and kind, or with none."""
        found = defaultdict(list)
        for (its, day, *rest), value in (medians or self.medians(source)).items():
            if its == kind:
                found[day].append((*rest, value))
        width = len(next(iter(found.values()))[0]) if found else 2
        return [(*row, *its) for row in self.band(place) for its in found.get(row[0], [(None,) * width])]


@pytest.fixture(scope="module")
def study():
    return Study()


@pytest.fixture(scope="module")
def folder(spark, study, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("study"))
    study.write(spark, path)
    return path


def _plain(rows):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in rows), key=str)


def _same(df, rows):
    assert _plain(df.collect()) == _plain(rows)


KINDS = {"mode": "mode", "padd": "padd", "region": "region", "haul": "haul"}


@pytest.mark.parametrize("kind", KINDS)
def test_medians_and_comparisons(spark, study, folder, kind):
    short = {long: name for name, long in [(long, name) for long, name in MODES.items()]}
    for source, module in (("load", loads), ("rate", rates)):
        found = study.medians(source)
        rows = [(day, short.get(segment, segment) if source == "load" and kind == "mode" else segment, value) for (its, day, segment), value in found.items() if its == kind]
        _same(getattr(module, f"{source}_median_by_{kind}")(spark, folder), rows)
        compared = getattr(reports, f"{source}_compare_{kind}")(spark, folder)
        _same(compared.select(*compared.columns[:8]), study.compared(source, kind))
    if kind == "haul":
        order = {r["LOH_type"]: r["LOH_order"] for r in compared.collect()}
        assert order.items() <= {"city": 1, "short": 2, "mid": 3, "tweener": 4, "long": 5, "extra-long": 6, None: None}.items()
    if kind == "mode":
        for row in compared.collect():
            fsc = (row["y"] - 1.2) / 6.5
            assert math.isclose(row["plain"], (row["y"] - 1.2) / 6) and math.isclose(row["whole cents"], math.ceil(fsc * 100) / 100)


@pytest.mark.parametrize("source", ["load", "rate"])
def test_whole_studies_and_their_chart_points(spark, study, folder, source):
    rows = [(kind, *row) for kind in KINDS for row in study.compared(source, kind)]
    _same(getattr(reports, f"{source}_fuel_study")(spark, folder), rows)
    points = {(kind, ds, "projected", name, value) for kind, ds, _, _, _, name, value, *_ in rows}
    points |= {(kind, row[0], "observed", row[-2], row[-1]) for kind, *row in rows if row[-1] is not None}
    _same(getattr(reports, f"{source}_trends")(spark, folder), points)


def _box(values):
    values = sorted(values)

    def at(p):
        place = (len(values) - 1) * p
        low = values[math.floor(place)]
        return low + (values[math.ceil(place)] - low) * (place % 1)

    q1, q3 = at(0.25), at(0.75)
    inside = [v for v in values if q1 - 1.5 * (q3 - q1) <= v <= q3 + 1.5 * (q3 - q1)]
    return len(values), q1, at(0.5), q3, min(inside), max(inside), len(values) - len(inside)


def _boxes(rows):
    groups = defaultdict(list)
    for *key, value in rows:
        if value is not None:
            groups[tuple(key)].append(value)
    return [(*key, *_box(values)) for key, values in groups.items()]


def test_averages_and_distributions(spark, study, folder):
    band = list(study.band())
    averages = [sum(row[5] for row in band if row[4] == name) / 11 for name, _, _ in SCENARIOS]
    _same(prices.band_averages(spark, folder), [(name, average, 11) for (name, _, _), average in zip(SCENARIOS, averages)])
    rows = [(kind, *row[-2:]) for kind in KINDS for row in study.compared("load", kind)]
    _same(reports.load_distributions(spark, folder), [(*box, *averages) for box in _boxes(rows)])
    by_mode = study.medians("load", lambda mode, _: (mode,))
    rows = [(kind, *row[-3:]) for kind in ("padd", "region", "haul") for row in study.compared("load", kind, by_mode)]
    _same(reports.load_distributions_by_mode(spark, folder), _boxes(rows))
    by_mode = study.medians("rate", lambda mode, _: (mode,))
    for kind, report in (("padd", "mode"), ("region", "mode_and_region"), ("haul", "mode_and_haul")):
        boxes = _boxes([row[-3:] for row in study.compared("rate", kind, by_mode)])
        _same(getattr(reports, f"rate_distributions_by_{report}")(spark, folder), [(*box, *averages) for box in boxes])


@pytest.mark.parametrize("kind", ["padd", "region", "haul"])
def test_medians_by_mode_within_each_class(spark, study, folder, kind):
    for source, module in (("load", loads), ("rate", rates)):
        found = study.medians(source, lambda mode, _: (mode,))
        rows = [(day, mode, segment, value) for (its, day, segment, mode), value in found.items() if its == kind]
        _same(getattr(module, f"{source}_median_by_mode_and_{kind}")(spark, folder), rows)


def test_study_by_mode_writes_a_table_for_each_kind(spark, study, folder, scratch_dir):
    by_mode = study.medians("load", lambda mode, _: (mode,))
    rows = {kind: [(kind, *row[:6], row[-2], row[-3], row[-1]) for row in study.compared("load", kind, by_mode)] for kind in ("padd", "region", "haul")}
    _same(studies.load_fuel_study_by_mode(spark, folder, scratch_dir), [row for its in rows.values() for row in its])
    for kind, its in rows.items():
        _same(spark.read.parquet(f"{scratch_dir}/load_compare_{kind}_by_mode"), its)


def test_study_by_geography(spark, study, folder):
    found, expected = study.medians("load", lambda _, place: (place,)), []
    for place in ("USA", "PADD5"):
        own = {key[:3]: value for key, value in found.items() if key[3] == place}
        expected += [(place, kind, *row) for kind in KINDS for row in study.compared("load", kind, own, place)]
    _same(reports.load_study_by_geography(spark, folder), expected)


def test_charges_against_contract_rates(spark, study, folder):
    expected = []
    for load, shipped, mode, origin, dest, miles, charge, _ in study.loads:
        usable = [
            (r[1] + dt.timedelta(days=1), r[0], math.floor(100 * r[5] / r[4] + 0.5) / 100)
            for r in study.rates
            if r[2] == MODES[mode] and r[3] == f"{origin}-{dest}" and r[1] + dt.timedelta(days=1) <= shipped
        ]
        day, rate, per_mile = max((r for r in usable if r[2] > 0), default=(None, None, None))
        due = None if rate is None else per_mile * miles
        expected.append((load, shipped, MODES[mode], charge, rate, day, due, None if rate is None else charge - due))
    assert sum(row[4] is not None for row in expected) > 10
    _same(costs.load_rate_audit(spark, folder), expected)


def test_schedule_costs(spark, study, folder):
    sums = defaultdict(lambda: [0, 0.0, 0.0])
    for row, _, _ in study.trimmed():
        earlier = [y for ds, y in study.series["DOE", "USA"] if ds <= row[1]]
        for name, base, mpg, rounded in SCHEDULES if earlier else []:
            fsc = (earlier[-1] - base) / mpg
            its = sums[name, row[1].replace(day=1), MODES[row[2]]]
            its[0] += 1
            its[1] += row[6]
            its[2] += (math.ceil(fsc * 100) / 100 if rounded else fsc) * row[5]
    found = {tuple(r)[:3]: tuple(r)[3:] for r in costs.schedule_cost_study(spark, folder).collect()}
    assert found.keys() == sums.keys()
    for key, (many, charged, due) in sums.items():
        assert found[key] == pytest.approx((many, charged, due, charged - due))


def _line(points):
    """Slope, intercept and r2 of (x, y) points, by deviations from their means."""
    if len(points) < 3 or len({x for x, _ in points}) == 1:
        return None, None, None
    mean_x, mean_y = (sum(values) / len(points) for values in zip(*points))
    spread_x, spread_y = sum((x - mean_x) ** 2 for x, _ in points), sum((y - mean_y) ** 2 for _, y in points)
    slope = sum((x - mean_x) * (y - mean_y) for x, y in points) / spread_x
    return slope, mean_y - slope * mean_x, slope**2 * spread_x / spread_y if len({y for _, y in points}) > 1 else None


def _segments(study):
    for row, _, cost in study.trimmed():
        classes, _ = study.classes(*row[3:6])
        for kind, segment in {"mode": MODES[row[2]], **classes}.items():
            yield kind, segment, row, cost


def _price(study, day):
    return next((y for ds, y in reversed(study.series["DOE", "USA"]) if ds <= day), None)


def _close(found, expected):
    assert found.keys() == expected.keys()
    for key, values in expected.items():
        for got, value in zip(found[key], values, strict=True):
            assert got is value if value is None else math.isclose(got, value, rel_tol=1e-6, abs_tol=1e-8), (key, found[key], values)


def test_lagged_prices(spark, study, folder):
    points = defaultdict(list)
    for kind, segment, row, cost in _segments(study):
        for lag in range(-9, 10):
            price = _price(study, row[1] - dt.timedelta(weeks=lag))
            if price is not None:
                points[kind, segment, lag].append((price, cost))
    found = {tuple(r)[:3]: tuple(r)[3:] for r in formulas.price_lag_study(spark, folder).collect()}
    _close(found, {key: (len(its), *_line(its)) for key, its in points.items()})


def test_formulas_from_earlier_months(spark, study, folder):
    groups, everywhere = defaultdict(list), {}
    for kind, segment, row, cost in _segments(study):
        price = _price(study, row[1])
        if price is not None:
            groups[kind, segment].append((row[1].replace(day=1), price, cost, row[5], row[6]))
            everywhere[row[0]] = (row[1].replace(day=1), price, cost)

    def formula(rows, month):
        slope, start, _ = _line([(price, cost) for its, price, cost, *_ in rows if its < month])
        return None if slope is None else lambda price: start + slope * price

    expected = {}
    for key, rows in groups.items():
        for month in {row[0] for row in rows}:
            own = [row[1:] for row in rows if row[0] == month]
            charged, errors = [], []
            for rule in (formula(list(everywhere.values()), month), formula(rows, month)):
                charged.append(rule and sum(rule(price) * miles for price, _, miles, _ in own))
                errors.append(rule and sum(abs(rule(price) - cost) for price, cost, *_ in own) / len(own))
            expected[(month, *key)] = (len(own), sum(row[3] for row in own), *charged, *errors)
    found = {tuple(r)[:3]: tuple(r)[3:] for r in formulas.surcharge_formula_backtest(spark, folder).collect()}
    _close(found, expected)


def test_drivers_of_cost(spark, study, folder):
    rows = defaultdict(dict)
    for kind, segment, row, cost in _segments(study):
        price = _price(study, row[1])
        if price is not None and row[3] and row[4] and "K1A" not in row[3:5]:
            rows[row[0]] |= {kind: segment, "price": price, "cost": cost}
    terms = sorted({(kind, row[kind]) for row in rows.values() for kind in KINDS})
    design = np.array([[1.0, row["price"], *[float(row[kind] == level) for kind, level in terms]] for row in rows.values()])
    solved = np.linalg.lstsq(design, np.array([row["cost"] for row in rows.values()]), rcond=None)[0]
    held, expected = design[:, 2:].sum(axis=0), {("price", None): (len(rows), solved[1])}
    constant = solved[0]
    for kind in KINDS:
        own = [at for at, term in enumerate(terms) if term[0] == kind]
        middle = sum(held[at] * solved[2 + at] for at in own) / len(rows)
        constant += middle
        expected |= {terms[at]: (held[at], solved[2 + at] - middle) for at in own}
    expected["constant", None] = (len(rows), constant)
    _close({tuple(r)[:2]: tuple(r)[2:] for r in formulas.fuel_rate_drivers(spark, folder).collect()}, expected)


def test_drivers_that_always_go_together_have_no_effects():
    same = np.array([0, 1, 0, 1])
    args = np.array([2.0, 2.5, 3.0, 3.5]), np.array([5, 6, 7, 8]), np.array([0.1, 0.2, 0.3, 0.5])
    assert formulas.separate_effects(args[0], [same, same], *args[1:]) is None
    assert formulas.separate_effects(args[0], [same], *args[1:]) is not None


def test_series_from_named_fields(spark, study, folder):
    _same(prices.custom_series(spark, folder), study.series["DOEG", "USA"])


def test_without_schedules_there_are_no_charges(spark, study, folder):
    none = spark.createDataFrame([], "schedule_name string, base_price double, mpg double, round_up_cents boolean")
    assert prices.schedule_charges(spark.createDataFrame([(3.0,)], "y double"), none).count() == 0
