"""Fantasy football form analysis, forecasting and squad selection across many leagues and managers."""

__version__ = "0.1.0"
