"""Jobs. Each takes a session and a data folder and returns its result as a DataFrame."""
