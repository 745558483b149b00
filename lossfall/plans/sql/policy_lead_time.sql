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
)
select product_id, fc, policy_lead_days from lead
