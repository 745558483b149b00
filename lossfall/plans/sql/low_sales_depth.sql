with latest as (
    select * from fulfill_units
    qualify row_number() over (partition by unit_id order by ingest_ts desc) = 1
),
prod as (
    select * from products
    qualify row_number() over (partition by product_id order by product_key desc) = 1
),
catpol as (select distinct category, lead_time_floor, min_sales_depth from category_policy),
depth as (
    select product_id, count(*) as depth_units
    from latest
    where cast(reserve_ts as date) > date '2025-05-03'
      and cast(reserve_ts as date) <= date '2025-05-31'
      and status not in ('customer_cancelled', 'seller_cancelled', 'warehouse_cancellation_requested', 'procurement_cancellation_requested')
      and seller_id in (select seller_id from sellers where is_first_party = 1)
    group by product_id
)
select d.product_id, cast(d.depth_units as bigint) as depth_units, c.min_sales_depth
from depth d
left join prod p on p.product_id = d.product_id
left join catpol c on c.category = p.category
where d.depth_units < 30 and d.depth_units < c.min_sales_depth
