"""Jobs that turn raw pages, documents and chats into training data for language models."""
