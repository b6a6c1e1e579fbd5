-- User history, type 2, rebuilt from user_info change envelopes (DuckDB).
with b as (select min(dt) as bday, max(dt) as dday from catalog_lines),
e as (select distinct type, ts, data, old from db_changes where tbl = 'user_info' and ts is not null),
x as (
  select data, ts, json_extract_string(data, '$.id') as id,
         strftime(make_timestamp(ts * 1000000) + interval 8 hour, '%Y-%m-%d') as change_day,
         case type when 'delete' then 3 when 'update' then 2 when 'insert' then 1 else 0 end as type_rank
  from e
),
y as (select x.*, greatest(change_day, b.bday) as vday from x, b where change_day <= b.dday),
z as (select *, row_number() over (partition by id, vday order by ts desc, type_rank desc, data desc) as rn from y),
v as (select * from z where rn = 1)
select id, json_extract_string(data, '$.login_name') as login_name, json_extract_string(data, '$.nick_name') as nick_name,
       md5(json_extract_string(data, '$.name')) as name, md5(json_extract_string(data, '$.phone_num')) as phone_num,
       md5(json_extract_string(data, '$.email')) as email, json_extract_string(data, '$.user_level') as user_level,
       json_extract_string(data, '$.birthday') as birthday, json_extract_string(data, '$.gender') as gender,
       json_extract_string(data, '$.create_time') as create_time, json_extract_string(data, '$.operate_time') as operate_time,
       vday as start_date,
       coalesce(strftime(lead(cast(vday as date)) over (partition by id order by vday) - interval 1 day, '%Y-%m-%d'),
                '9999-12-31') as end_date
from v
