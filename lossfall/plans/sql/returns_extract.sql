with pins as (
    select pincode, any_value(city) as city, any_value(state) as state, any_value(zone) as zone,
           any_value(city_tier) as city_tier, any_value(assets) as assets
    from pincodes group by pincode
),
extract as (
    select o.d as full_date, p.bu, o.status, g.city, g.state, g.zone, g.city_tier,
           sum(o.quantity) as units, sum(o.amount) as gmv,
           sum(o.sla * o.quantity) / nullif(sum(o.quantity), 0) as avg_sla,
           sum(o.rvp.rvp_qty) as rvp_qty, sum(o.rvp.rvp_val) as rvp_val,
           sum(o.rvp.order_qty) as rvp_order_qty, sum(o.rvp.order_val) as rvp_order_val
    from (select *, cast(try_strptime(cast(approve_max_date_key as varchar), '%Y%m%d') as date) as d
          from order_units) o
    left join products p on p.product_key = o.product_key
    left join pins g on g.pincode = o.dest_pincode
    where year(o.d) = 2025 and month(o.d) = 3 and o.item_type = 'physical'
      and o.status not in ('created', 'on_hold')
      and o.is_replacement = 0 and o.is_exchange = 0 and o.is_duplicate = 0 and o.is_freebie = 0
    group by all
)
select full_date, bu, status, city, state, zone, city_tier, cast(units as bigint) as units,
       cast(gmv as decimal(28, 2)) as gmv, avg_sla, cast(rvp_qty as bigint) as rvp_qty,
       cast(rvp_val as decimal(28, 2)) as rvp_val, cast(rvp_order_qty as bigint) as rvp_order_qty,
       cast(rvp_order_val as decimal(28, 2)) as rvp_order_val
from extract
