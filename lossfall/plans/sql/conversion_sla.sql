with pins as (
    select pincode, any_value(city) as city, any_value(state) as state, any_value(zone) as zone,
           any_value(city_tier) as city_tier, any_value(assets) as assets
    from pincodes group by pincode
)
select p.bu, g.city_tier,
       sum(o.sla * o.quantity) / nullif(sum(o.quantity), 0) as avg_sla,
       cast(sum(o.quantity) as bigint) as units
from order_units o
left join products p on p.product_key = o.product_key
left join pins g on g.pincode = o.dest_pincode
where o.status not in ('cancelled', 'created', 'on_hold') and o.sla is not null
group by p.bu, g.city_tier
