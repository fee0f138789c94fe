"""Analytics for chatbot navigation and escalation to agents."""
