-- Both kinds of readings in one table.
-- uses: typed_daily, typed_hourly
select 'daily' as cadence, arithmetic_mean as measure, * from typed_daily
union all by name
select 'hourly' as cadence, sample_measurement as measure, value as peak, * from typed_hourly
