"""Flight delay and traffic models, and a registry of their training runs."""
