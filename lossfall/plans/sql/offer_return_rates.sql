select offer_format, month, cast(sum(gross_units) as bigint) as gross_units,
       cast(sum(rto_units) as bigint) as rto_units, cast(sum(rvp_units) as bigint) as rvp_units,
       sum(rto_units) / nullif(sum(gross_units), 0) as rto_rate,
       sum(rvp_units) / nullif(sum(gross_units), 0) as rvp_rate
from offer_sales where is_first_party = 1
group by offer_format, month
