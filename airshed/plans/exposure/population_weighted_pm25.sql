-- uses: pm25_county_day
select stcountyfp[1:2] as state_code, date_trunc('month', record_date)::date as month_start,
    sum(pop)::bigint as person_days, sum(pm25 * pop) / sum(pop) as weighted_pm25,
    sum(if(pm25 <= 12, pop, 0))::bigint as good_person_days,
    sum(if(pm25 > 12 and pm25 <= 35, pop, 0))::bigint as moderate_person_days,
    sum(if(pm25 > 35 and pm25 <= 150, pop, 0))::bigint as high_person_days,
    sum(if(pm25 > 150, pop, 0))::bigint as severe_person_days
from pm25_county_day
join county_population using (stcountyfp)
where pop > 0
group by all
