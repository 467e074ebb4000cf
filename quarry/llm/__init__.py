"""Preparing training data: filtering, near-duplicate removal, secret scanning,
mixing, tokenizing and related steps over documents, web pages, vectors and chats."""
