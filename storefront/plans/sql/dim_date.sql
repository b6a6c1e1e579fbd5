-- Every day of the business date's year with ISO week, weekday, workday flag and holiday (DuckDB).
with d as (select max(dt) as day from catalog_lines),
days as (
  select unnest(generate_series(cast(left(day, 4) || '-01-01' as date), cast(left(day, 4) || '-12-31' as date), interval 1 day)) as t from d
)
select strftime(t, '%Y-%m-%d') as date_id, cast(week(t) as varchar) as week_id, cast(isodow(t) as varchar) as week_day,
       cast(day(t) as varchar) as day, cast(month(t) as varchar) as month, cast(quarter(t) as varchar) as quarter,
       cast(year(t) as varchar) as year,
       case when isodow(t) > 5 or h.holiday_id is not null then '0' else '1' end as is_workday, h.holiday_id
from days
left join (select date_id, min(holiday_id) as holiday_id from holidays group by 1) h on h.date_id = strftime(t, '%Y-%m-%d')
