-- uses: nearby_fires
select stcountyfp, record_date, pm25, count(*) as fires,
    first(fod_id order by km, fod_id) as nearest_fod_id, min(km) as nearest_km, pop
from nearby_fires
group by all
