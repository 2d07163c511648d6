"""Jobs that compose sources and operators to build the warehouse, publish it, and refresh it with late-arriving events."""
