-- uses: county_year_exposure
select stcountyfp, year, state, county, latitude, longitude, coalesce(p.pop, 0) as pop,
    coalesce(e.measured_days, 0) as measured_days, coalesce(e.smoke_days, 0) as smoke_days,
    coalesce(e.smoke_days * p.pop, 0) as person_days, peak_smoke_pm25,
    case when e.measured_days is null then 'unmonitored' when e.smoke_days > 0 then 'exposed'
        else 'not_exposed' end as status
from county_shapes
cross join (select distinct year from county_year_exposure)
left join county_boxes using (stcountyfp)
left join county_population p using (stcountyfp)
left join county_year_exposure e using (stcountyfp, year)
