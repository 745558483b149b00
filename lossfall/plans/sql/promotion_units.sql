select product_id, cast(sum(gross_units) as bigint) as offer_units
from offer_sales
where offer_flag = 1 and is_first_party = 1 and date_key between 20250525 and 20250531
group by product_id
