"""Conversations between account owners and the analytics assistant."""

from tillbook.plans.chat.conversations import (
    conversation_context,
    conversation_list,
    conversation_titles,
    conversation_transcripts,
)
from tillbook.plans.chat.intake import chat_message_intake

__all__ = [
    "chat_message_intake",
    "conversation_context",
    "conversation_list",
    "conversation_titles",
    "conversation_transcripts",
]
