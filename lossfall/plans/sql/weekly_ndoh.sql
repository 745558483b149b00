with snap as (
    select *, cast(try_strptime(reco_date, '%d/%m/%Y') as date) as snapshot_date
    from reco_snapshots
)
select product_id, fc, snapshot_date, cast(sum(generated) as bigint) as generated,
       cast(coalesce(sum(recommended), 0) as bigint) as recommended,
       cast(sum(generated) - coalesce(sum(recommended), 0) as bigint) as ndoh
from snap where snapshot_date is not null
group by product_id, fc, snapshot_date
