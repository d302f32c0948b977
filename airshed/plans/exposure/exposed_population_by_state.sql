-- uses: county_year_exposure
with states as (
    select stcountyfp[1:2] as state_code, year,
        count(*) filter (smoke_days > 0) as exposed_counties,
        sum(if(smoke_days > 0, pop, 0))::bigint as exposed_pop,
        sum(pop * smoke_days)::bigint as person_days
    from county_year_exposure
    group by all
), residents as (
    select stcountyfp[1:2] as state_code, sum(pop)::bigint as pop from county_population group by 1
)
select states.*, coalesce(pop, 0) as state_pop, exposed_pop / nullif(pop, 0) as exposed_share,
    (rank() over (partition by year order by exposed_pop desc))::int as year_rank
from states
left join residents using (state_code)
