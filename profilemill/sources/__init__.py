"""Sources and sinks for profile data: the API, topics, files and tables."""
