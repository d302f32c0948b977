-- uses: pm25_county_day, sites_near_counties
select stcountyfp, record_date, count(*) as points, min(km) as nearest_km,
    sum(level * weight) / sum(weight) as pm25_estimate
from sites_near_counties
anti join pm25_county_day using (stcountyfp, record_date)
group by all
