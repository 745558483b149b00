select product_id, offer_format, offer_flag, offer_class, month, date_key, bu,
       super_category, category, brand,
       cast(sum(gross_value) as decimal(28, 2)) as gmv, cast(sum(gross_units) as bigint) as units,
       cast(sum(rto_value) as decimal(28, 2)) as rto_gmv, cast(sum(rto_units) as bigint) as rto_units,
       cast(sum(rvp_value) as decimal(28, 2)) as rvp_gmv, cast(sum(rvp_units) as bigint) as rvp_units
from offer_sales
where is_first_party = 1 and week = 18
group by all
