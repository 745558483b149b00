with latest as (
    select * from fulfill_units
    qualify row_number() over (partition by unit_id order by ingest_ts desc) = 1
),
week_units as (
    select product_id, dest_pincode, fc, cast(reserve_ts as date) as day, seller_id,
           case when lower(trim(movement_type)) in ('local', 'zonal') then 1 else 0 end as regional
    from latest
    where cast(reserve_ts as date) between date '2025-05-25' and date '2025-05-31'
      and status not in ('customer_cancelled', 'seller_cancelled', 'warehouse_cancellation_requested', 'procurement_cancellation_requested')
),
daily as (
    select product_id, fc, day, count(*) as units, sum(regional) as regional
    from week_units group by product_id, fc, day
),
stock as (
    select product_id, fc, date '1899-12-30' + day_serial as day,
           coalesce(sum(on_hand), 0) as on_hand
    from fc_inventory group by product_id, fc, day_serial
)
select d.product_id, d.fc,
       cast(sum(least(greatest(coalesce(s.on_hand, 0) - d.regional, 0), d.units - d.regional))
            as bigint) as promise_excess
from daily d
left join stock s on s.product_id = d.product_id and s.fc = d.fc and s.day = d.day
group by d.product_id, d.fc
