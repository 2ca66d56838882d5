"""Key columns shared by every grouping, window and join in the library."""

SESSION_KEY = ["season", "round_number", "session_name"]
ENTRANT_KEY = [*SESSION_KEY, "driver_code"]
LAP_KEY = [*ENTRANT_KEY, "lap_number"]

DEFAULT_SESSION_NAME = "Q"
