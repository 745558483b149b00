with orders as (
    select * from purchase_orders
    qualify row_number() over (partition by po_id order by po_id) = 1
),
po_lines as (
    select po_id, fc, status, cast(created_at as date) as created_date, unnest(lines) as l
    from orders
),
done as (
    select l.product_id as product_id, fc,
           datediff('day', cast(try_strptime(cast(l.initiated_date_key as varchar), '%Y%m%d') as date),
                    cast(try_strptime(cast(l.updated_date_key as varchar), '%Y%m%d') as date)) as days
    from po_lines
    where l.line_status = 'completed'
      and try_strptime(cast(l.initiated_date_key as varchar), '%Y%m%d') is not null
      and try_strptime(cast(l.updated_date_key as varchar), '%Y%m%d') is not null
)
select product_id,
       coalesce(avg(case when fc = 'fc_aster' then cast(days as double) end), 0.0) as fc_aster,
       coalesce(avg(case when fc = 'fc_birch' then cast(days as double) end), 0.0) as fc_birch,
       coalesce(avg(case when fc = 'fc_cedar' then cast(days as double) end), 0.0) as fc_cedar,
       coalesce(avg(case when fc = 'fc_dune' then cast(days as double) end), 0.0) as fc_dune,
       coalesce(avg(case when fc = 'fc_elm' then cast(days as double) end), 0.0) as fc_elm,
       coalesce(avg(case when fc = 'fc_fern' then cast(days as double) end), 0.0) as fc_fern,
       coalesce(avg(case when fc = 'fc_grove' then cast(days as double) end), 0.0) as fc_grove,
       coalesce(avg(case when fc = 'fc_heath' then cast(days as double) end), 0.0) as fc_heath,
       coalesce(avg(case when fc = 'fc_iris' then cast(days as double) end), 0.0) as fc_iris,
       coalesce(avg(case when fc = 'fc_juniper' then cast(days as double) end), 0.0) as fc_juniper,
       coalesce(avg(case when fc = 'fc_kestrel' then cast(days as double) end), 0.0) as fc_kestrel,
       coalesce(avg(case when fc = 'fc_larch' then cast(days as double) end), 0.0) as fc_larch,
       coalesce(avg(case when fc = 'fc_maple' then cast(days as double) end), 0.0) as fc_maple
from done group by product_id
