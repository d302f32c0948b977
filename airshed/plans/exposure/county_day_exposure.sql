-- uses: pm25_county_day, county_fires
select d.stcountyfp, record_date, pm25, is_high, count(fod_id) as fires,
    coalesce(sum(f.acres), 0) as acres, is_high and fires > 0 as is_smoke,
    coalesce(p.pop, 0) as pop
from pm25_county_day d
left join county_population p using (stcountyfp)
left join county_fires f on f.stcountyfp = d.stcountyfp and record_date - start_date between 0 and 7
group by d.stcountyfp, record_date, pm25, is_high, p.pop
