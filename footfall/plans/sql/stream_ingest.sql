{extract_events}
