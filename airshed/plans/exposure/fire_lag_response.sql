-- uses: pm25_county_day, county_fires
select size_class as fire_size_class, (record_date - start_date)::int as lag_days,
    count(*) as pairs, avg(pm25) as mean_pm25, median(pm25) as median_pm25,
    avg(is_high::int) as high_share
from (select distinct size_class, stcountyfp, start_date from county_fires)
join pm25_county_day using (stcountyfp)
where record_date - start_date between -7 and 14
group by all
