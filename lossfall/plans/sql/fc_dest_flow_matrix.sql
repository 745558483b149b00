with latest as (
    select * from fulfill_units
    qualify row_number() over (partition by unit_id order by ingest_ts desc) = 1
),
pins as (
    select pincode, any_value(city) as city, any_value(state) as state, any_value(zone) as zone,
           any_value(city_tier) as city_tier, any_value(assets) as assets
    from pincodes group by pincode
),
u as (
    select l.*, cast(l.reserve_ts as date) as d, lower(trim(g.zone)) as zone,
           case when lower(trim(l.movement_type)) in ('local', 'zonal') then 1 else 0 end as regional
    from latest l left join pins g on g.pincode = l.dest_pincode
    where l.status not in ('customer_cancelled', 'seller_cancelled', 'warehouse_cancellation_requested', 'procurement_cancellation_requested')
)
select d - cast(dayofweek(d) as integer) as week_start, fc, zone, cast(count(*) as bigint) as units,
       cast(sum(regional) as bigint) as regional_units
from u group by 1, 2, 3
