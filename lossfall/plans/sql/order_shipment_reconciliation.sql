with placed as (
    select order_item_id,
           coalesce(sum(quantity) filter (status not in ('cancelled', 'created', 'on_hold')), 0) as ordered_units
    from (select * from order_units qualify row_number() over (partition by order_item_unit_id) = 1) group by all
),
shipped as (
    select order_item_id, count(*) as shipped_units
    from (select * from fulfill_units qualify row_number() over (partition by unit_id order by ingest_ts desc) = 1)
    where status not in ('customer_cancelled', 'seller_cancelled', 'warehouse_cancellation_requested',
                         'procurement_cancellation_requested')
    group by all
)
select coalesce(p.order_item_id, s.order_item_id) as order_item_id,
       cast(coalesce(ordered_units, 0) as bigint) as ordered_units, coalesce(shipped_units, 0) as shipped_units,
       cast(coalesce(shipped_units, 0) - coalesce(ordered_units, 0) as bigint) as difference,
       p.order_item_id is not null as in_orders
from placed p full join shipped s on p.order_item_id = s.order_item_id
where coalesce(shipped_units, 0) <> coalesce(ordered_units, 0)
