with lines as (
    select fc, unnest(lines) as line from (select distinct * from purchase_orders)
),
done as (
    select line.product_id as product_id, fc,
           date_diff('day', try_strptime(cast(line.initiated_date_key as varchar), '%Y%m%d')::date,
                     try_strptime(cast(line.updated_date_key as varchar), '%Y%m%d')::date) as days
    from lines where line.line_status = 'completed'
),
observed as (
    select product_id, fc, count(*) as lines, avg(days) as mean_days,
           cast(quantile_disc(days, 0.9) as int) as p90_days
    from done where days is not null group by all
),
prod as (
    select * from products qualify row_number() over (partition by product_id order by product_key desc) = 1
),
planned as (
    select f.product_id, f.fc, max(case when f.lead_days is null then 7.0
                                        when f.lead_days = 0 then c.lead_time_floor
                                        else f.lead_days end) as policy_days
    from product_fc_policy f left join prod p on p.product_id = f.product_id
    left join category_policy c on c.category = p.category group by all
)
select product_id, fc, lines, mean_days, p90_days, coalesce(policy_days, 7.0) as policy_days,
       mean_days - coalesce(policy_days, 7.0) as gap_days
from observed left join planned using (product_id, fc)
