with reports as (
    select *, cast(reserve_ts as date) - cast(dayofweek(reserve_ts) as integer) as reserve_week,
           lower(trim(movement_type)) in ('local', 'zonal') as regional,
           status not in ('customer_cancelled', 'seller_cancelled', 'warehouse_cancellation_requested', 'procurement_cancellation_requested') as shipped
    from fulfill_units
),
span as (select cast(min(reserve_ts) as date) as first, cast(max(reserve_ts) as date) as last from fulfill_units),
weeks as (
    select distinct reserve_week as week_start from reports, span
    where reserve_week >= first and reserve_week + 6 <= last
),
stood as (
    select week_start, r.* from weeks join reports r on r.ingest_ts < cast(week_start + 10 as timestamp)
    qualify row_number() over (partition by week_start, unit_id order by ingest_ts desc) = 1
),
latest as (
    select * from reports qualify row_number() over (partition by unit_id order by ingest_ts desc) = 1
),
published as (
    select week_start, fc, unit_id, coalesce(regional, false) as regional from stood
    where shipped and reserve_week = week_start
),
now as (
    select week_start, fc, unit_id, coalesce(regional, false) as regional
    from latest join weeks on reserve_week = week_start where shipped
)
select coalesce(p.week_start, n.week_start) as week_start, coalesce(p.fc, n.fc) as fc,
       count(p.unit_id) as published_units, count(n.unit_id) as current_units,
       count(*) filter (p.regional) as published_regional_units, count(*) filter (n.regional) as current_regional_units,
       count(*) filter (p.unit_id is null) as added_units, count(*) filter (n.unit_id is null) as withdrawn_units
from published p full join now n on p.week_start = n.week_start and p.fc = n.fc and p.unit_id = n.unit_id
group by 1, 2
