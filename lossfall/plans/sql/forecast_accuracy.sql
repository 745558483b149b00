with latest as (
    select *, cast(reserve_ts as date) - cast(dayofweek(reserve_ts) as integer) as week_start from fulfill_units
    qualify row_number() over (partition by unit_id order by ingest_ts desc) = 1
),
span as (select cast(min(reserve_ts) as date) as first, cast(max(reserve_ts) as date) as last from fulfill_units),
actual as (
    select product_id, fc, week_start, count(*) as units from latest
    where status not in ('customer_cancelled', 'seller_cancelled', 'warehouse_cancellation_requested', 'procurement_cancellation_requested')
    group by all
),
files as (
    select distinct cast(try_strptime(reco_date, '%d/%m/%Y') as date) as day, product_id, fc, generated, recommended,
           forecast_1, forecast_2, forecast_3, forecast_4
    from reco_snapshots where try_strptime(reco_date, '%d/%m/%Y') is not null
),
long as (
    select day, product_id, fc, unnest([1, 2, 3, 4]) as horizon,
           cast(unnest([forecast_1, forecast_2, forecast_3, forecast_4]) as decimal(18, 6)) as forecast
    from files
),
forecasts as (
    select product_id, fc, horizon, day - cast(dayofweek(day) as integer) + 7 * horizon as week_start,
           sum(forecast) as forecast
    from long group by all
),
covered as (
    select distinct f.week_start, horizon from forecasts f, span where f.week_start >= first and f.week_start + 6 <= last
),
sides as (
    select product_id, fc, week_start, horizon, forecast, 0 as units
    from forecasts join covered using (week_start, horizon) where forecast is not null
    union all
    select product_id, fc, week_start, horizon, 0, units from actual join covered using (week_start)
),
points as (
    select product_id, fc, week_start, horizon, sum(forecast) as forecast, sum(units) as units from sides group by all
),
prod as (
    select product_id, bu from products qualify row_number() over (partition by product_id order by product_key desc) = 1
),
totals as (
    select bu, fc, horizon, cast(sum(forecast) as double) as forecast_units, cast(sum(units) as bigint) as actual_units,
           cast(sum(abs(forecast - units)) as double) as abs_error
    from points left join prod using (product_id)
    group by 1, 2, 3
)
select *, abs_error / nullif(actual_units, 0) as wape, (forecast_units - actual_units) / nullif(actual_units, 0) as bias
from totals
