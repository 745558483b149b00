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
)
select product_id, fc, day, cast(count(*) as bigint) as units,
       cast(sum(regional) as bigint) as regional_units,
       cast(count(*) - sum(regional) as bigint) as national_units
from week_units
group by product_id, fc, day
