"""Constants defined by the health app's export format."""

# An export is a file named export*.zip that contains this XML document.
EXPORT_PREFIX = "export"
EXPORT_SUFFIX = ".zip"
EXPORT_MEMBER = "apple_health_export/export.xml"

# Prefixes of record types, workout activities and sleep values. The other common record type
# prefix, HKQuantityTypeIdentifier, has the same length as RECORD_TYPE_PREFIX.
RECORD_TYPE_PREFIX = "HKCategoryTypeIdentifier"
ACTIVITY_PREFIX = "HKWorkoutActivityType"
SLEEP_PREFIX = "HKCategoryValueSleepAnalysis"

# Sleep stages. A sleep record's value is SLEEP_PREFIX followed by one of them.
IN_BED = "InBed"
AWAKE = "Awake"
CORE = "AsleepCore"
DEEP = "AsleepDeep"
REM = "AsleepREM"
UNSPECIFIED = "AsleepUnspecified"
SLEEP_STAGES = (IN_BED, AWAKE, CORE, DEEP, REM, UNSPECIFIED)
SLEEP_TOKENS = tuple(SLEEP_PREFIX + stage for stage in SLEEP_STAGES)

# Other category values that may appear instead of a numeric value.
OTHER_TOKENS = (
    "HKCategoryValueNotApplicable",
    "HKCategoryValueHeadphoneAudioExposureEventSevenDayLimit",
    "HKCategoryValueEnvironmentalAudioExposureEventMomentaryLimit",
    "HKCategoryValueAppleStandHourIdle",
    "HKCategoryValueAppleStandHourStood",
)

# Record types, without their prefix.
HEART_RATE = "HeartRate"
RESTING_HEART_RATE = "RestingHeartRate"
ACTIVE_ENERGY = "ActiveEnergyBurned"
BASAL_ENERGY = "BasalEnergyBurned"
VO2MAX = "VO2Max"

# The blood pressure correlation type and the two record types it pairs.
BLOOD_PRESSURE = "HKCorrelationTypeIdentifierBloodPressure"
SYSTOLIC_PRESSURE = "HKQuantityTypeIdentifierBloodPressureSystolic"
DIASTOLIC_PRESSURE = "HKQuantityTypeIdentifierBloodPressureDiastolic"

# Activities tracked by default, without their prefix, and their report labels.
STRENGTH = "TraditionalStrengthTraining"
RUNNING = "Running"
HIIT = "HighIntensityIntervalTraining"
CORE_TRAINING = "CoreTraining"
TRACKED_ACTIVITIES = (STRENGTH, RUNNING, HIIT, CORE_TRAINING)
ACTIVITY_LABELS = {STRENGTH: "StrengthTraining"}

# Types of workout statistics.
DISTANCE_STATISTIC = "HKQuantityTypeIdentifierDistanceWalkingRunning"
CYCLING_STATISTIC = "HKQuantityTypeIdentifierDistanceCycling"
SWIMMING_STATISTIC = "HKQuantityTypeIdentifierDistanceSwimming"
ENERGY_STATISTIC = "HKQuantityTypeIdentifierActiveEnergyBurned"

# Workout metadata keys.
ELEVATION_KEY = "HKElevationAscended"
INDOOR_KEY = "HKIndoorWorkout"
AVERAGE_METS_KEY = "HKAverageMETs"
