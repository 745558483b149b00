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
),
filled as (
    select bu, city_tier, status, coalesce(units, 0) as units, coalesce(gmv, 0) as gmv,
           coalesce(rvp_qty, 0) as rvp_qty, coalesce(rvp_val, 0) as rvp_val,
           cast(round_even(coalesce(avg_sla, 0.0), 0) as integer) as sla
    from extract
),
by_sla as (
    select bu, city_tier, sla,
           coalesce(sum(case when status <> 'cancelled' then units else 0 end), 0) as total_units,
           coalesce(sum(case when status = 'cancelled' then units else 0 end), 0) as cancelled_units,
           coalesce(sum(case when status = 'returned' then units - rvp_qty else 0 end), 0) as rto_units,
           coalesce(sum(rvp_qty), 0) as rvp_units,
           coalesce(sum(case when status <> 'cancelled' then gmv else 0 end), 0) as total_gmv,
           coalesce(sum(case when status = 'cancelled' then gmv else 0 end), 0) as cancelled_gmv,
           coalesce(sum(case when status = 'returned' then gmv - rvp_val else 0 end), 0) as rto_gmv,
           coalesce(sum(rvp_val), 0) as rvp_gmv
    from filled group by bu, city_tier, sla
),
points as (
    select city_tier, bu, cast(sla as double) as x,
           cast(cast(cancelled_gmv + rto_gmv + rvp_gmv as decimal(28, 2)) as double) as y
    from by_sla
)
select city_tier, bu,
       case when min(x) = max(x) then avg(y) else regr_intercept(y, x) end as intercept,
       case when min(x) = max(x) then null else regr_slope(y, x) end as slope
from points group by city_tier, bu
