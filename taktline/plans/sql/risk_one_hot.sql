-- uses: risk_feature_table
SELECT operation_id,
       ([downtime_occurred, is_part_tied, reliability_score, part_complexity_score]
        || [if(station_type = level, 1, 0) FOR level IN levels.station_types[2:]]
        || [if(skill_level = level, 1, 0) FOR level IN levels.skills[2:]]
        || [if(shift_name = level, 1, 0) FOR level IN levels.shifts[2:]])::DOUBLE[] AS features,
       defect_occurred
FROM (SELECT *,
             (SELECT {'station_types': list_sort(list_distinct(list(station_type))),
                      'skills': list_sort(list_distinct(list(skill_level))),
                      'shifts': list_sort(list_distinct(list(shift_name)))}
              FROM risk_feature_table) AS levels
      FROM risk_feature_table)
