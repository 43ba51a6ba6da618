"""Jobs for bets and their financial transactions."""
