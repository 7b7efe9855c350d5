"""Models trained on the chat history."""
