"""Reference SQL (DuckDB dialect) stating what the price reports return."""

# Usable records per fetch and the clean series, later fetches winning per date.
PRICE_SERIES_CTES = """
valid_payloads as (
    select * from price_payloads where (case when json_valid(payload) then json_type(payload) end) = 'ARRAY'
),
records as (
    select payload_id, ticker, geography, fetched_at, unnest(cast(payload as json[])) as r from valid_payloads
),
usable as (
    select payload_id, ticker, geography, fetched_at, ds, max(y) as y from (
        select payload_id, ticker, geography, fetched_at,
            case when regexp_full_match(substr(r->>'data_Timestamp', 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 then try_cast(substr(r->>'data_Timestamp', 1, 10) as date) end as ds,
            try_cast(trim(r->>'data_Value') as double) as y
        from records
    ) p
    where ds is not null and y is not null and isfinite(y)
    group by all
),
series as (
    select ticker, geography, ds, y, fetched_at from (
        select *, row_number() over (partition by ticker, geography, ds order by fetched_at desc, payload_id desc) as rn
        from usable
    ) w where rn = 1
),
load_diesel as (
    select ds, y from series
    where ticker = 'DOE' and geography = 'USA' and ds between date '2018-10-27' and date '2022-11-14'
),
load_band as (
    select ds, y, doe_avg, doe_avg / 6 as doe_rpm, s.scenario as rate, (doe_avg - s.base_price) / s.mpg as value
    from (
        select ds, y, avg(y) over w as doe_avg, count(y) over w as n
        from load_diesel window w as (order by ds rows between current row and 9 following)
    ) a, fsc_scenarios s
    where n = 10
),
rate_diesel as (
    select ds, y from series where ticker = 'DOE' and geography = 'USA' and ds >= date '2018-10-27'
),
rate_band as (
    select ds, y, doe_avg, doe_avg / 6 as doe_rpm, s.scenario as rate, (doe_avg - s.base_price) / s.mpg as value
    from (
        select ds, y, avg(y) over w as doe_avg, count(y) over w as n
        from rate_diesel window w as (order by ds rows between current row and 9 following)
    ) a, fsc_scenarios s
    where n = 10
)
"""

PRICE_SERIES_INGEST_SQL = "with " + PRICE_SERIES_CTES + "select * from series"

TICKER_SERIES_SQL = "with " + PRICE_SERIES_CTES + "select ds, y from load_diesel order by ds"

CUSTOM_SERIES_SQL = (
    "with " + PRICE_SERIES_CTES
    + "select ds, y from series where ticker = 'DOEG' and geography = 'USA' order by ds"
)

PROJECTION_BAND_SQL = "with " + PRICE_SERIES_CTES + "select * from load_band order by ds, rate"

BAND_AVERAGES_SQL = (
    "with " + PRICE_SERIES_CTES
    + "select rate, avg(value) as avg_value, count(*) as dates from load_band group by rate"
)

PROJECTION_BAND_ALL_SERIES_SQL = (
    "with " + PRICE_SERIES_CTES
    + """select geography, ds, y, doe_avg, doe_avg / 6 as doe_rpm, s.scenario as rate,
        (doe_avg - s.base_price) / s.mpg as value
    from (
        select geography, ds, y, avg(y) over w as doe_avg, count(y) over w as n
        from series where ticker = 'DOE' and ds between date '2018-10-27' and date '2022-11-14'
        window w as (partition by geography order by ds rows between current row and 9 following)
    ) a, fsc_scenarios s
    where n = 10"""
)

PRICE_ROLLING_MEANS_SQL = (
    "with " + PRICE_SERIES_CTES
    + """select ticker, geography, ds, y,
        case when count(y) over w = 10 then avg(y) over w end as avg10
    from series
    window w as (partition by ticker, geography order by ds rows between current row and 9 following)"""
)

PRICE_REVISIONS_SQL = (
    "with " + PRICE_SERIES_CTES
    + """select ticker, geography, ds, count(*) as fetches,
        arg_min(y, fetched_at) as first_value, arg_max(y, fetched_at) as final_value,
        arg_max(y, fetched_at) - arg_min(y, fetched_at) as change
    from usable group by ticker, geography, ds having count(distinct y) > 1"""
)

PRICE_SERIES_GAPS_SQL = (
    "with " + PRICE_SERIES_CTES
    + """select ticker, geography, prev_ds, ds, cast(ds - prev_ds as integer) as gap_days,
        cast(isodow(ds) as integer) as weekday
    from (select ticker, geography, ds, lag(ds) over (partition by ticker, geography order by ds) as prev_ds
          from series) g
    where prev_ds is not null and ds - prev_ds <> 7"""
)

SURCHARGE_SCHEDULES_SQL = (
    "with " + PRICE_SERIES_CTES
    + """select d.ds, s.schedule_name, d.y,
        case when s.round_up_cents then ceil(((d.y - s.base_price) / s.mpg) * 100) / 100
             else (d.y - s.base_price) / s.mpg end as fsc
    from load_diesel d, fsc_schedules s"""
)
