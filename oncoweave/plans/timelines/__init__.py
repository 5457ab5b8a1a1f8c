"""Jobs for longitudinal analysis of each participant's biopsies."""
