from loadwright.cli import main

main()
