"""Chatbot nodes that represent a request for an agent."""

from pyspark.sql import Column

from mealdesk.functions.columns import ColumnOrName, as_column

# Node and button names exactly as the chatbot logs them; the variant has two spaces.
HELP_NODE = "HELP_WITH_ORDER"
AGENT_NODE = "CHAT_WITH_US"
AGENT_NODE_VARIANT = "CHAT_WITH_US  :-I have another issue"
AGENT_OPTION = "Connect to an agent"


def is_agent_request(node: ColumnOrName = "node") -> Column:
    """Check whether a node is the agent node or one of its variants."""
    return as_column(node).startswith(AGENT_NODE)
