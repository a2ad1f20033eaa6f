SELECT subject_id, raw_type AS type, raw_value AS value, raw_start AS start_date, raw_end AS end_date,
       concat_ws(',',
           if(raw_type IS NULL, 'missing_type', NULL),
           if(NOT timed, 'bad_time', NULL),
           if(elapsed_seconds < 0, 'ends_before_start', NULL),
           if(stage IS NOT NULL AND elapsed_seconds >= 86400, 'sleep_too_long', NULL),
           if(stage IS NULL AND number IS NULL AND raw_value NOT IN (
               'HKCategoryValueNotApplicable',
               'HKCategoryValueHeadphoneAudioExposureEventSevenDayLimit',
               'HKCategoryValueEnvironmentalAudioExposureEventMomentaryLimit',
               'HKCategoryValueAppleStandHourIdle',
               'HKCategoryValueAppleStandHourStood'
           ), 'bad_value', NULL)
       ) AS reasons
FROM parsed_records
WHERE reasons != ''
