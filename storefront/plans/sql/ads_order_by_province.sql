-- Per horizon and province: orders and final amount (DuckDB).
with d as (select max(dt) as day from catalog_lines),
p1 as (
    with d as (select max(dt) as day from catalog_lines),
    lines as (
        with d as (select max(dt) as day from catalog_lines),
        env as (
          select distinct tbl, type, ts, data from db_changes
          where tbl in ('order_detail', 'order_info', 'order_detail_activity', 'order_detail_coupon')
            and type in ('bootstrap-insert', 'insert')
        ),
        j as (
          select tbl, ts, data, json_extract_string(data, '$.id') as id,
                 row_number() over (partition by tbl, json_extract_string(data, '$.id') order by ts, data) as rn
          from env
        ),
        lines as (select ts, data from j where tbl = 'order_detail' and rn = 1),
        heads as (
          select json_extract_string(data, '$.id') as order_id, json_extract_string(data, '$.user_id') as user_id,
                 json_extract_string(data, '$.province_id') as province_id
          from j where tbl = 'order_info' and rn = 1
        ),
        acts as (
          select json_extract_string(data, '$.order_detail_id') as line_id,
                 arg_min(json_extract_string(data, '$.activity_id'), id) as activity_id,
                 arg_min(json_extract_string(data, '$.activity_rule_id'), id) as activity_rule_id
          from j where tbl = 'order_detail_activity' group by 1
        ),
        cps as (
          select json_extract_string(data, '$.order_detail_id') as line_id,
                 arg_min(json_extract_string(data, '$.coupon_id'), id) as coupon_id
          from j where tbl = 'order_detail_coupon' group by 1
        ),
        dic as (
          select nullif(string_split(line, chr(9))[2], '') as code, min(nullif(string_split(line, chr(9))[3], '')) as name
          from catalog_lines, d
          where tbl = 'base_dic' and dt = d.day and nullif(string_split(line, chr(9))[4], '') = '24'
          group by 1
        )
        select json_extract_string(l.data, '$.id') as id,
               json_extract_string(l.data, '$.order_id') as order_id,
               h.user_id, json_extract_string(l.data, '$.sku_id') as sku_id, h.province_id,
               a.activity_id, a.activity_rule_id, c.coupon_id,
               strftime(try_cast(json_extract_string(l.data, '$.create_time') as timestamp), '%Y-%m-%d') as date_id,
               json_extract_string(l.data, '$.create_time') as create_time,
               json_extract_string(l.data, '$.source_id') as source_id,
               json_extract_string(l.data, '$.source_type') as source_type_code,
               dic.name as source_type_name,
               try_cast(json_extract_string(l.data, '$.sku_num') as bigint) as sku_num,
               cast(try_cast(json_extract_string(l.data, '$.sku_num') as decimal(20,0))
                    * try_cast(json_extract_string(l.data, '$.order_price') as decimal(16,2)) as decimal(16,2)) as split_original_amount,
               try_cast(json_extract_string(l.data, '$.split_activity_amount') as decimal(16,2)) as split_activity_amount,
               try_cast(json_extract_string(l.data, '$.split_coupon_amount') as decimal(16,2)) as split_coupon_amount,
               try_cast(json_extract_string(l.data, '$.split_total_amount') as decimal(16,2)) as split_total_amount
        from lines l
        left join heads h on h.order_id = json_extract_string(l.data, '$.order_id')
        left join acts a on a.line_id = json_extract_string(l.data, '$.id')
        left join cps c on c.line_id = json_extract_string(l.data, '$.id')
        left join dic on dic.code = json_extract_string(l.data, '$.source_type')
    ),
    prov as (
        with d as (select max(dt) as day from catalog_lines),
        province_lines as (
          select string_split(line, chr(9)) as f from catalog_lines, d
          where tbl = 'base_province' and dt = d.day
        ),
        prov as (
          select arg_min(f, (-len(list_filter(f[1:6], lambda x: x <> '')), f)) as f from province_lines
          where nullif(f[1], '') is not null group by nullif(f[1], '')
        ),
        reg as (
          select nullif(string_split(line, chr(9))[1], '') as id,
                 nullif(string_split(line, chr(9))[2], '') as region_name
          from catalog_lines, d where tbl = 'base_region' and dt = d.day
        )
        select nullif(f[1], '') as id, nullif(f[2], '') as province_name, nullif(f[4], '') as area_code,
               nullif(f[5], '') as iso_code, nullif(f[6], '') as iso_3166_2, nullif(f[3], '') as region_id,
               (select min(region_name) from reg where reg.id = nullif(f[3], '')) as region_name
        from prov
    ),
    agg as (
      select province_id, date_id as dt, count(distinct order_id) as order_count_1d,
             cast(sum(split_original_amount) as decimal(16,2)) as order_original_amount_1d,
             cast(sum(coalesce(split_activity_amount, 0)) as decimal(16,2)) as activity_reduce_amount_1d,
             cast(sum(coalesce(split_coupon_amount, 0)) as decimal(16,2)) as coupon_reduce_amount_1d,
             cast(sum(split_total_amount) as decimal(16,2)) as order_total_amount_1d
      from lines, d where date_id <= d.day group by province_id, date_id
    )
    select agg.province_id, agg.dt, prov.province_name, prov.area_code, prov.iso_code, prov.iso_3166_2,
           order_count_1d, order_original_amount_1d, activity_reduce_amount_1d, coupon_reduce_amount_1d, order_total_amount_1d
    from agg left join prov on prov.id = agg.province_id
),
pn as (
    with d as (select max(dt) as day from catalog_lines),
    daily as (
        with d as (select max(dt) as day from catalog_lines),
        lines as (
            with d as (select max(dt) as day from catalog_lines),
            env as (
              select distinct tbl, type, ts, data from db_changes
              where tbl in ('order_detail', 'order_info', 'order_detail_activity', 'order_detail_coupon')
                and type in ('bootstrap-insert', 'insert')
            ),
            j as (
              select tbl, ts, data, json_extract_string(data, '$.id') as id,
                     row_number() over (partition by tbl, json_extract_string(data, '$.id') order by ts, data) as rn
              from env
            ),
            lines as (select ts, data from j where tbl = 'order_detail' and rn = 1),
            heads as (
              select json_extract_string(data, '$.id') as order_id, json_extract_string(data, '$.user_id') as user_id,
                     json_extract_string(data, '$.province_id') as province_id
              from j where tbl = 'order_info' and rn = 1
            ),
            acts as (
              select json_extract_string(data, '$.order_detail_id') as line_id,
                     arg_min(json_extract_string(data, '$.activity_id'), id) as activity_id,
                     arg_min(json_extract_string(data, '$.activity_rule_id'), id) as activity_rule_id
              from j where tbl = 'order_detail_activity' group by 1
            ),
            cps as (
              select json_extract_string(data, '$.order_detail_id') as line_id,
                     arg_min(json_extract_string(data, '$.coupon_id'), id) as coupon_id
              from j where tbl = 'order_detail_coupon' group by 1
            ),
            dic as (
              select nullif(string_split(line, chr(9))[2], '') as code, min(nullif(string_split(line, chr(9))[3], '')) as name
              from catalog_lines, d
              where tbl = 'base_dic' and dt = d.day and nullif(string_split(line, chr(9))[4], '') = '24'
              group by 1
            )
            select json_extract_string(l.data, '$.id') as id,
                   json_extract_string(l.data, '$.order_id') as order_id,
                   h.user_id, json_extract_string(l.data, '$.sku_id') as sku_id, h.province_id,
                   a.activity_id, a.activity_rule_id, c.coupon_id,
                   strftime(try_cast(json_extract_string(l.data, '$.create_time') as timestamp), '%Y-%m-%d') as date_id,
                   json_extract_string(l.data, '$.create_time') as create_time,
                   json_extract_string(l.data, '$.source_id') as source_id,
                   json_extract_string(l.data, '$.source_type') as source_type_code,
                   dic.name as source_type_name,
                   try_cast(json_extract_string(l.data, '$.sku_num') as bigint) as sku_num,
                   cast(try_cast(json_extract_string(l.data, '$.sku_num') as decimal(20,0))
                        * try_cast(json_extract_string(l.data, '$.order_price') as decimal(16,2)) as decimal(16,2)) as split_original_amount,
                   try_cast(json_extract_string(l.data, '$.split_activity_amount') as decimal(16,2)) as split_activity_amount,
                   try_cast(json_extract_string(l.data, '$.split_coupon_amount') as decimal(16,2)) as split_coupon_amount,
                   try_cast(json_extract_string(l.data, '$.split_total_amount') as decimal(16,2)) as split_total_amount
            from lines l
            left join heads h on h.order_id = json_extract_string(l.data, '$.order_id')
            left join acts a on a.line_id = json_extract_string(l.data, '$.id')
            left join cps c on c.line_id = json_extract_string(l.data, '$.id')
            left join dic on dic.code = json_extract_string(l.data, '$.source_type')
        ),
        prov as (
            with d as (select max(dt) as day from catalog_lines),
            province_lines as (
              select string_split(line, chr(9)) as f from catalog_lines, d
              where tbl = 'base_province' and dt = d.day
            ),
            prov as (
              select arg_min(f, (-len(list_filter(f[1:6], lambda x: x <> '')), f)) as f from province_lines
              where nullif(f[1], '') is not null group by nullif(f[1], '')
            ),
            reg as (
              select nullif(string_split(line, chr(9))[1], '') as id,
                     nullif(string_split(line, chr(9))[2], '') as region_name
              from catalog_lines, d where tbl = 'base_region' and dt = d.day
            )
            select nullif(f[1], '') as id, nullif(f[2], '') as province_name, nullif(f[4], '') as area_code,
                   nullif(f[5], '') as iso_code, nullif(f[6], '') as iso_3166_2, nullif(f[3], '') as region_id,
                   (select min(region_name) from reg where reg.id = nullif(f[3], '')) as region_name
            from prov
        ),
        agg as (
          select province_id, date_id as dt, count(distinct order_id) as order_count_1d,
                 cast(sum(split_original_amount) as decimal(16,2)) as order_original_amount_1d,
                 cast(sum(coalesce(split_activity_amount, 0)) as decimal(16,2)) as activity_reduce_amount_1d,
                 cast(sum(coalesce(split_coupon_amount, 0)) as decimal(16,2)) as coupon_reduce_amount_1d,
                 cast(sum(split_total_amount) as decimal(16,2)) as order_total_amount_1d
          from lines, d where date_id <= d.day group by province_id, date_id
        )
        select agg.province_id, agg.dt, prov.province_name, prov.area_code, prov.iso_code, prov.iso_3166_2,
               order_count_1d, order_original_amount_1d, activity_reduce_amount_1d, coupon_reduce_amount_1d, order_total_amount_1d
        from agg left join prov on prov.id = agg.province_id
    )
    select province_id, province_name, area_code, iso_code, iso_3166_2,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then order_count_1d else 0 end) as bigint) as order_count_7d,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then order_original_amount_1d else 0 end) as decimal(16,2)) as order_original_amount_7d,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then activity_reduce_amount_1d else 0 end) as decimal(16,2)) as activity_reduce_amount_7d,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then coupon_reduce_amount_1d else 0 end) as decimal(16,2)) as coupon_reduce_amount_7d,
           cast(sum(case when dt >= strftime(cast(d.day as date) - interval 6 day, '%Y-%m-%d') then order_total_amount_1d else 0 end) as decimal(16,2)) as order_total_amount_7d,
           cast(sum(order_count_1d) as bigint) as order_count_30d,
           cast(sum(order_original_amount_1d) as decimal(16,2)) as order_original_amount_30d,
           cast(sum(activity_reduce_amount_1d) as decimal(16,2)) as activity_reduce_amount_30d,
           cast(sum(coupon_reduce_amount_1d) as decimal(16,2)) as coupon_reduce_amount_30d,
           cast(sum(order_total_amount_1d) as decimal(16,2)) as order_total_amount_30d,
           any_value(d.day) as dt
    from daily, d
    where dt <= d.day and dt >= strftime(cast(d.day as date) - interval 29 day, '%Y-%m-%d')
    group by province_id, province_name, area_code, iso_code, iso_3166_2
)
select (select day from d) as dt, 1 as recent_days, province_id, province_name, area_code, iso_code, iso_3166_2,
       order_count_1d as order_count, order_total_amount_1d as order_total_amount
from p1, d where p1.dt = d.day
union all
select (select day from d), 7, province_id, province_name, area_code, iso_code, iso_3166_2, order_count_7d, order_total_amount_7d from pn
union all
select (select day from d), 30, province_id, province_name, area_code, iso_code, iso_3166_2, order_count_30d, order_total_amount_30d from pn
