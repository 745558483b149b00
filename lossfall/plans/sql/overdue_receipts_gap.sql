with prod as (
    select * from products
    qualify row_number() over (partition by product_id order by product_key desc) = 1
),
catpol as (select distinct category, lead_time_floor, min_sales_depth from category_policy),
lead as (
    select distinct f.product_id, f.fc,
           case when f.lead_days is null then 7.0
                when f.lead_days = 0 then cast(c.lead_time_floor as double)
                else f.lead_days end as policy_lead_days
    from product_fc_policy f
    left join prod p on p.product_id = f.product_id
    left join catpol c on c.category = p.category
),
orders as (
    select * from purchase_orders
    qualify row_number() over (partition by po_id order by po_id) = 1
),
po_lines as (
    select po_id, fc, status, cast(created_at as date) as created_date, unnest(lines) as l
    from orders
),
dated as (
    select l.product_id as product_id, fc, l.line_status as line_status,
           l.quantity as quantity, l.received_quantity as received_quantity,
           cast(try_strptime(cast(l.initiated_date_key as varchar), '%Y%m%d') as date) as initiated
    from po_lines
),
due as (
    select d.*, datediff('day', date '2025-05-25', d.initiated)
                + coalesce(pl.policy_lead_days, 7.0) as due_offset
    from dated d
    left join lead pl on pl.product_id = d.product_id and pl.fc = d.fc
)
select product_id, fc, cast(sum(quantity) as bigint) as ordered,
       cast(sum(received_quantity) as bigint) as received,
       cast(greatest(sum(quantity) - sum(received_quantity), 0) as bigint) as lead_time_gap
from due
where (line_status = 'approved' and due_offset between -70 and 6)
   or (line_status = 'completed' and due_offset between 0 and 6)
group by product_id, fc
