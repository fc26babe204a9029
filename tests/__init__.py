"""Tests for the fleetlife library."""
