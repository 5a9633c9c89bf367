"""Scheduled jobs that write and publish the warehouse layers."""
