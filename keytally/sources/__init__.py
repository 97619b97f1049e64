"""Where records come from: stored tables, file streams and message-bus topics."""
