-- uses: county_year_exposure
select year, sum(pop)::bigint as monitored_pop, sum(if(high_days > 0, pop, 0))::bigint as high_pop,
    count(*) filter (smoke_days > 0) as exposed_counties,
    sum(if(smoke_days > 0, pop, 0))::bigint as exposed_pop,
    sum(pop * smoke_days)::bigint as person_days
from county_year_exposure
group by year
