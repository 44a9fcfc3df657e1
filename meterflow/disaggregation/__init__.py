"""Estimating one appliance's power from the whole-building (mains) signal, and scoring estimates."""
