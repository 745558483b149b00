select distinct date_key from offer_sales
where is_first_party = 1 and week = 18 and date_key >= 20250503
order by date_key
