-- Churned and returning users of the business date (DuckDB).
with d as (select max(dt) as day from catalog_lines),
now_td as (
    with d as (select max(dt) as day from catalog_lines),
    prov as (
      select nullif(string_split(line, chr(9))[4], '') as area_code, min(nullif(string_split(line, chr(9))[1], '')) as province_id
      from catalog_lines, d where tbl = 'base_province' and dt = d.day group by 1
    ),
    rec as (select distinct * from app_log where page is not null and ts is not null),
    v as (
      select common.mid as mid_id, common.ba as brand, common.md as model, common.os as operate_system,
             common.vc as version_code, common.ch as channel, common.uid as user_id, common.ar as ar,
             page.page_id as page_id, page.last_page_id as last_page_id, ts,
             strftime(make_timestamp(ts * 1000) + interval 8 hour, '%Y-%m-%d') as date_id,
             strftime(make_timestamp(ts * 1000) + interval 8 hour, '%Y-%m-%d %H:%M:%S') as view_time
      from rec
    ),
    s as (
      select *, mid_id || '-' || cast(max(case when last_page_id is null then ts end) over (
               partition by mid_id, date_id order by ts, page_id
               range between unbounded preceding and current row) as varchar) as session_id
      from v
    ),
    f as (
      select *, row_number() over (partition by date_id, mid_id, session_id order by ts, page_id, user_id) as rn
      from s where user_id is not null
    ),
    logins as (select user_id, date_id from f where rn = 1),
    b as (select min(dt) as bday, max(dt) as dday from catalog_lines),
    ue as (select distinct type, ts, data from db_changes where tbl = 'user_info' and ts is not null),
    bu as (
      select json_extract_string(data, '$.id') as id,
             arg_max(json_extract_string(data, '$.create_time'),
                     (ts, case type when 'delete' then 3 when 'update' then 2 when 'insert' then 1 else 0 end, data)) as create_time
      from ue, b
      where strftime(make_timestamp(ts * 1000000) + interval 8 hour, '%Y-%m-%d') <= b.bday
      group by 1
    ),
    seed as (
      select bu.id as user_id, max(l.date_id) as last_login, count(l.date_id) as n, any_value(bu.create_time) as create_time
      from bu left join logins l on l.user_id = bu.id and l.date_id <= (select bday from b)
      group by bu.id
    ),
    later as (
      select user_id, max(date_id) as last_login, count(*) as n
      from logins, b where date_id > b.bday and date_id <= b.dday group by 1
    )
    select coalesce(s.user_id, l.user_id) as user_id,
           coalesce(l.last_login, s.last_login, strftime(try_cast(s.create_time as timestamp), '%Y-%m-%d')) as login_date_last,
           coalesce(case when s.user_id is not null then greatest(s.n, 1) end, 0) + coalesce(l.n, 0) as login_count_td,
           (select dday from b) as dt
    from seed s full join later l on s.user_id = l.user_id
),
prev_td as (
    with d as (select max(dt) as day from catalog_lines),
    prov as (
      select nullif(string_split(line, chr(9))[4], '') as area_code, min(nullif(string_split(line, chr(9))[1], '')) as province_id
      from catalog_lines, d where tbl = 'base_province' and dt = d.day group by 1
    ),
    rec as (select distinct * from app_log where page is not null and ts is not null),
    v as (
      select common.mid as mid_id, common.ba as brand, common.md as model, common.os as operate_system,
             common.vc as version_code, common.ch as channel, common.uid as user_id, common.ar as ar,
             page.page_id as page_id, page.last_page_id as last_page_id, ts,
             strftime(make_timestamp(ts * 1000) + interval 8 hour, '%Y-%m-%d') as date_id,
             strftime(make_timestamp(ts * 1000) + interval 8 hour, '%Y-%m-%d %H:%M:%S') as view_time
      from rec
    ),
    s as (
      select *, mid_id || '-' || cast(max(case when last_page_id is null then ts end) over (
               partition by mid_id, date_id order by ts, page_id
               range between unbounded preceding and current row) as varchar) as session_id
      from v
    ),
    f as (
      select *, row_number() over (partition by date_id, mid_id, session_id order by ts, page_id, user_id) as rn
      from s where user_id is not null
    ),
    logins as (select user_id, date_id from f where rn = 1),
    b as (select min(dt) as bday, strftime(cast(max(dt) as date) - interval 1 day, '%Y-%m-%d') as dday from catalog_lines),
    ue as (select distinct type, ts, data from db_changes where tbl = 'user_info' and ts is not null),
    bu as (
      select json_extract_string(data, '$.id') as id,
             arg_max(json_extract_string(data, '$.create_time'),
                     (ts, case type when 'delete' then 3 when 'update' then 2 when 'insert' then 1 else 0 end, data)) as create_time
      from ue, b
      where strftime(make_timestamp(ts * 1000000) + interval 8 hour, '%Y-%m-%d') <= b.bday
      group by 1
    ),
    seed as (
      select bu.id as user_id, max(l.date_id) as last_login, count(l.date_id) as n, any_value(bu.create_time) as create_time
      from bu left join logins l on l.user_id = bu.id and l.date_id <= (select bday from b)
      group by bu.id
    ),
    later as (
      select user_id, max(date_id) as last_login, count(*) as n
      from logins, b where date_id > b.bday and date_id <= b.dday group by 1
    )
    select coalesce(s.user_id, l.user_id) as user_id,
           coalesce(l.last_login, s.last_login, strftime(try_cast(s.create_time as timestamp), '%Y-%m-%d')) as login_date_last,
           coalesce(case when s.user_id is not null then greatest(s.n, 1) end, 0) + coalesce(l.n, 0) as login_count_td,
           (select dday from b) as dt
    from seed s full join later l on s.user_id = l.user_id
)
select (select day from d) as dt,
       (select count(*) from now_td, d where login_date_last = strftime(cast(d.day as date) - interval 7 day, '%Y-%m-%d')) as user_churn_count,
       (select count(*) from now_td join prev_td on prev_td.user_id = now_td.user_id, d
        where now_td.login_date_last = d.day
          and prev_td.login_date_last <= strftime(cast(d.day as date) - interval 8 day, '%Y-%m-%d')) as user_back_count
