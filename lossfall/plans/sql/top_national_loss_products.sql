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
lane_units as (
    select product_id, dest_pincode, fc, count(*) as units, sum(regional) as regional_units,
           count(*) - sum(regional) as national_units
    from week_units
    group by product_id, dest_pincode, fc
),
prod as (
    select * from products
    qualify row_number() over (partition by product_id order by product_key desc) = 1
),
per_product as (
    select product_id, sum(units) as units, sum(national_units) as national_units
    from lane_units group by product_id
),
ranked as (
    select row_number() over (order by national_units desc, product_id asc) as loss_rank, *
    from per_product
)
select cast(r.loss_rank as integer) as loss_rank, r.product_id, p.title,
       cast(r.units as bigint) as units, cast(r.national_units as bigint) as national_units,
       r.national_units / r.units as national_share
from ranked r left join prod p on p.product_id = r.product_id
where r.loss_rank <= 100
