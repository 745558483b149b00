with latest as (
    select * from fulfill_units
    qualify row_number() over (partition by unit_id order by ingest_ts desc) = 1
),
pins as (
    select pincode, any_value(city) as city, any_value(state) as state, any_value(zone) as zone,
           any_value(city_tier) as city_tier, any_value(assets) as assets
    from pincodes group by pincode
),
src as (
    select fc, min(zone) as zone
    from (select unnest(assets) as fc, zone from pins) group by fc
),
u as (
    select * from latest
    where cast(reserve_ts as date) >= date '2025-03-26' and status not in ('customer_cancelled', 'seller_cancelled', 'warehouse_cancellation_requested', 'procurement_cancellation_requested')
)
select u.product_key, p.product_id, p.title, p.brand, p.bu, p.super_category, p.category,
       p.sub_category, p.vertical, u.service_profile, u.movement_type, u.new_movement_type, u.fc,
       src.zone as source_zone, u.dest_pincode, pins.zone as dest_zone,
       cast(u.reserve_ts as date) as sales_date,
       cast(floor((dayofyear(cast(u.reserve_ts as date)) - 1) / 7) + 1 as integer) as week,
       monthname(cast(u.reserve_ts as date)) as month, u.status,
       case when s.is_first_party = 1 then 'Alpha' else 'Non-Alpha' end as seller_type,
       cast(count(distinct u.unit_id) as bigint) as units,
       cast(sum(o.amount) as decimal(28, 2)) as revenue
from u
left join order_units o on o.order_item_id = u.order_item_id and o.shipment_id = u.shipment_id
left join products p on p.product_key = u.product_key
left join sellers s on s.seller_id = u.seller_id
left join pins on pins.pincode = u.dest_pincode
left join src on src.fc = u.fc
group by all
