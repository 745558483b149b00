select p.bu, p.super_category, p.category, p.vertical, p.cms_vertical, o.service_profile,
       o.product_id, cast(floor((dayofyear(o.d) - 1) / 7) + 1 as integer) as week,
       cast(month(o.d) as integer) as month, cast(sum(o.quantity) as bigint) as units,
       cast(sum(o.amount) as decimal(28, 2)) as gmv,
       cast(sum(o.quantity * o.selling_price) as decimal(38, 2)) as fsp_sales
from (select *, cast(try_strptime(cast(approve_date_key as varchar), '%Y%m%d') as date) as d
      from order_units) o
left join products p on p.product_key = o.product_key
where o.approve_date_key >= 20250301 and o.approve_date_key < 20250901
  and o.category_id not in (21651, 21726)
  and o.status not in ('created', 'cancelled', 'on_hold')
  and o.is_pre_order = 0 and o.is_back_order = 0 and o.is_exchange = 0 and o.is_replacement = 0
  and o.is_duplicate = 0 and o.is_freebie = 0
  and upper(o.item_type) = 'PHYSICAL'
  and o.seller_id in (select seller_id from order_units group by seller_id
                      order by count(*) desc, seller_id asc limit 10)
group by all
