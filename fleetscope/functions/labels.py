"""Fixed code-to-text tables of the monitored server, stated as data."""

# Lock type codes and their short names.
LOCK_TYPES = {1: "S", 2: "X", 3: "IX", 4: "IS", 5: "SIX", 6: "U", 7: "IU", 8: "B"}

# Isolation level codes and their short names (lower case marks the
# "last committed" variants).
ISOLATION_LEVELS = {0: "NL", 1: "DR", 2: "CR", 3: "CS", 5: "RR", 7: "dr", 8: "cr", 9: "cs", 11: "LC"}

# Alarm severity codes and their names.
SEVERITY_NAMES = {1: "DESCRIPTION", 2: "INFORMATION", 3: "WARNING", 4: "EMERGENCY", 5: "FATAL"}

# Syslog levels for alarm severities 0 to 5.
SYSLOG_LEVELS = {0: "debug", 1: "info", 2: "notice", 3: "warning", 4: "err", 5: "crit"}

# The thirteen cumulative per-partition activity counters.
PARTITION_COUNTERS = [
    "lockreqs", "lockwts", "deadlks", "lktouts", "isreads", "iswrites", "isrewrites",
    "isdeletes", "bufreads", "bufwrites", "pagreads", "pagwrites", "seqscans",
]
