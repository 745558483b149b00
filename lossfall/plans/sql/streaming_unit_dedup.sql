select * from fulfill_units
qualify row_number() over (partition by unit_id order by ingest_ts) = 1
