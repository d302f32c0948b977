-- The daily readings with a parameter, a county, a real date and a numeric mean.
-- uses: typed_daily
select * from typed_daily
where parameter_code notnull and stcountyfp notnull and record_date notnull and value notnull
