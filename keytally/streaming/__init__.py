"""The jobs as Structured Streaming queries over topics or folders."""
