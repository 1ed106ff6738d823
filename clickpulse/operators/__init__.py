"""DataFrame -> DataFrame operators. None of them brings event-sized data to the
driver; a few read one small row (bounds, a maximum) or the list of event
types."""
