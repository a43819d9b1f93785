"""The sales jobs over documents as they arrive (Structured Streaming)."""
