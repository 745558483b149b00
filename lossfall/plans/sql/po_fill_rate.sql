with orders as (
    select * from purchase_orders
    qualify row_number() over (partition by po_id order by po_id) = 1
),
po_lines as (
    select po_id, fc, status, cast(created_at as date) as created_date, unnest(lines) as l
    from orders
)
select fc, created_date - cast(dayofweek(created_date) as integer) as week_start,
       cast(count(distinct po_id) as bigint) as orders, cast(sum(l.quantity) as bigint) as ordered,
       cast(sum(l.cancel_quantity) as bigint) as cancelled,
       cast(sum(l.received_quantity) as bigint) as received,
       sum(l.received_quantity) / nullif(sum(l.quantity) - sum(l.cancel_quantity), 0) as fill_rate
from po_lines group by 1, 2
