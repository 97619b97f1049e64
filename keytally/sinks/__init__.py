"""Where results go: folders standing in for topics, text logs and message-bus topics."""
