-- The made-up id that each message has in each table.
SELECT feed, msg_partition, msg_offset,
       map_from_entries(list_transform(
           ['archive', 'sales', 'request', 'location', 'current_astro', 'current_air_quality',
            'current', 'datas'],
           lambda t: (t, regexp_replace(md5(concat_ws('/', t, topic, msg_partition, msg_offset)),
                                        '(.{8})(.{4}).(.{3}).(.{3})(.{12})', '\1-\2-3\3-8\4-\5'))
       )) AS id_in
FROM all_messages
